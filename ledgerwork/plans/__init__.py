"""The loads, reports, checks, builders and models of the warehouse."""
