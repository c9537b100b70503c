"""Table maintenance jobs that reduce storage cost and improve read performance."""
