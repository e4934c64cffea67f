"""Ranked maintenance reports and their supporting worklists."""
