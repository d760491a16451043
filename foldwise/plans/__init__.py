"""Batch jobs, by subject.

Every job takes a session and its inputs and returns its result as a DataFrame. Jobs that store
something also take an ``output`` folder, which is by default a new one in the shared folder.
"""
