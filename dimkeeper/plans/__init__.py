"""Multi-step jobs that modify tables: loads, maintenance and anonymisation."""
