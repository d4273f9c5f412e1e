"""Rerunnable batch jobs that persist their output, such as reports, baselines and history."""
