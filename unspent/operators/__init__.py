"""Generic DataFrame operators with no subscription-specific logic."""
