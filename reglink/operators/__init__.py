"""DataFrame-to-DataFrame operators: matching, maintenance, reports, lookups and audits."""
