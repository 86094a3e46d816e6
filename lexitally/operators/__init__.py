"""DataFrame-to-DataFrame operators: tokens, counts, rankings and corpus analyses."""
