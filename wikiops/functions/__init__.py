"""Column expressions for titles, wiki markup, schedules and time, using built-in Spark functions.

Patterns use Java regex syntax, where ``(?i)`` and ``\\w`` are ASCII-only. Possessive quantifiers
keep matching time linear and avoid stack overflows on pages of any length.
"""
