"""Batch jobs that apply the plans to stored tables and report what they changed."""
