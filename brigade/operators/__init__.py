"""DataFrame-to-DataFrame operators that the jobs in ``brigade.plans`` compose."""
