"""Models learned from differences: triage, document links and change rules."""
