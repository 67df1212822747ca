"""Runnable jobs.  Each takes a session and the folder of input tables and
returns the job's result as a DataFrame; jobs with durable side effects
(history versions, run logs, quarantine, checkpoints) write below the
session's work root (see ``carelane.session.work_root``).

Modules that carry ``*_SQL`` constants state the same result in DuckDB SQL
over views named like the tables; the test suite compares the two.
"""
