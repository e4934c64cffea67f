"""Reminders that users schedule for themselves."""
