"""The named batch jobs.

A job takes a session and a data folder and returns a DataFrame. It is a thin call to the
transformation beside it, which takes rows from anywhere. The ``.sql`` file of the same name states
the job's result independently, and the tests compare the two.
"""
