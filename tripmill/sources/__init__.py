"""Readers and writers for input tables, the trip store, published results and external databases."""
