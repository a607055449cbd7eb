"""Generic, skew-tolerant DataFrame operators with no incident-specific logic."""
