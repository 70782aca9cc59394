"""The employee model: profiling, silver, gold, audits, analytics and refresh jobs."""
