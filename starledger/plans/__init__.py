"""The named analyses, loads, audits and report runs."""
