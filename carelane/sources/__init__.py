"""Readers and writers: the table folder, message logs, CSV files and durable stores."""
