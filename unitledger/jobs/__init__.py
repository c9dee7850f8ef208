"""Query entry points: one function per report or job, taking (spark, export folder)."""
