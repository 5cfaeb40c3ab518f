from __future__ import annotations

from datetime import date
from uuid import uuid4

import pytest

from dimkeeper import OPEN_END
from dimkeeper.command_line import main
from tests.helpers import bag


@pytest.fixture
def schema() -> str:
    return f"test_{uuid4().hex}"


@pytest.fixture
def config(tmp_path, schema) -> str:
    (tmp_path / "loads.csv").write_text(
        "file_name,scd_type,schema,target_table,primary_key,partition_column\n"
        f"rows.csv,2,{schema},t,k,\n"
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/rows.csv").write_text("k,a\n1,x\n")
    return str(tmp_path / "loads.csv")


def test_load_after_dry_run(spark, tmp_path, schema, config, capsys):
    command = [
        "load",
        "--config",
        config,
        "--load-date",
        "2024-01-01",
        f"{tmp_path}/inbox/rows.csv",
    ]
    main([*command, "--dry-run"], spark)
    assert (
        capsys.readouterr().out
        == f"first_load\t{schema}.t\t{tmp_path}/inbox/rows.csv\n"
    )
    assert not spark.catalog.databaseExists(schema)
    main(command, spark)
    target_df = spark.table(f"{schema}.t").select("k", "a", "start_date", "end_date")
    assert bag(target_df) == bag([("1", "x", date(2024, 1, 1), OPEN_END)])


def test_missing_file_aborts_load_before_any_write(spark, tmp_path, schema, config):
    with pytest.raises(SystemExit, match="gone.csv"):
        main(
            [
                "load",
                "--config",
                config,
                f"{tmp_path}/inbox/rows.csv",
                f"{tmp_path}/gone.csv",
            ],
            spark,
        )
    assert not spark.catalog.databaseExists(schema)


def test_watch_loads_available_files(spark, tmp_path, schema, config):
    main(
        [
            "watch",
            "--config",
            config,
            "--checkpoint",
            f"{tmp_path}/seen",
            f"{tmp_path}/inbox",
        ],
        spark,
    )
    assert spark.table(f"{schema}.t").count() == 1


def test_anonymize_file_with_gazetteer_file(spark, tmp_path, schema):
    # The note and the name it contains are synthetic.
    (tmp_path / "notes.csv").write_text('id,note\n1,"Hello, Joss"\n')
    (tmp_path / "names.csv").write_text("phrase,ent_type\nJoss,PERSON\n")
    input_args = [
        "--source",
        "file",
        f"{tmp_path}/notes.csv",
        "--gazetteer",
        "file",
        f"{tmp_path}/names.csv",
    ]
    main(
        [
            "anonymize",
            *input_args,
            "--ids",
            "id",
            "--text",
            "note",
            "--target",
            f"{schema}.t",
        ],
        spark,
    )
    assert bag(spark.table(f"{schema}.t")) == bag([("1", "Hello,  <Name> ")])
