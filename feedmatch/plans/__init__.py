"""Runnable jobs: each is a function of (spark, folder) that reads the input
tables stored in ``folder`` and returns its result as a DataFrame. Jobs whose
purpose is to write a table write it under the session's shared checkpoint
folder and return the table read back."""
