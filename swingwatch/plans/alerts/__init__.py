"""Swing alerts: reports, history, root cause analysis and reliability metrics."""
