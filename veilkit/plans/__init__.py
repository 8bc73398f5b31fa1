"""Whole-dataset plans: anonymization, writers, upserts and ready-made jobs."""
