"""DataFrame operators: cleaning, the reports, summaries, ordering and profiles."""
