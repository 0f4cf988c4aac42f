"""Structured Streaming versions of the loads, KPIs and question answering."""
