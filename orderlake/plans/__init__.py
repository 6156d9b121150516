"""Jobs that write to a lake: loads, summary refreshes, audits and repairs."""
