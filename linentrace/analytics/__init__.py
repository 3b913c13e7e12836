"""Audits, reports and models over the tables that the jobs maintain. They take and return DataFrames."""
