"""Sinks: keyed table loads, report materialisation, CSV export and the run
ledger."""
