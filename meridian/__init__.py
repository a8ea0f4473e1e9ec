"""Meridian: iterative graph and vector analytics on Spark DataFrames."""
