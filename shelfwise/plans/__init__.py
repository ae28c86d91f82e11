"""Load pipelines and named jobs.

Each job takes a session and the folder holding the warehouse tables and
returns a lazy DataFrame; the caller decides when to collect or write it.
"""
