"""DataFrame-to-DataFrame operators: ordering, ranking, joins, gates, profiles and audits."""
