"""DataFrame-to-DataFrame steps of the arrival jobs.

cleaning (rules and rejection reasons), star (dimensions and joins), enrich
(baseline and documents), trends and analytics (reports), quality (checks and
audits), records (de-duplication and latest versions), sketches (approximate
and sampled summaries) and learning (Spark ML models).
"""
