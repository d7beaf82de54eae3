"""DataFrame operators: backlog, ranking, capacity, matching, placement, ledger, submissions."""
