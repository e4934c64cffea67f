"""The batch jobs.

Each takes a session and a `source`, the folder or folders of a snapshot, and returns its result as
a DataFrame. A job with effects also takes the `output` folder to which it writes them, and a
`dry_run` flag that keeps it from writing any.
"""
