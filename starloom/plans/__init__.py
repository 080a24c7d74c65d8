"""The sales star schema: its dimensions, facts and reports, and the jobs that load it."""
