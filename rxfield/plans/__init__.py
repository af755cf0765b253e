"""Jobs of (session, folder of raw tables) -> DataFrame.

reporting: enrichment and the core sales reports; insights: engagement statistics and
further reports; quality: typed scans, integrity checks, milestone keys and expansion;
modelling: category codes, model table, hold-out and the forest; load: whole-batch
loading; streams: streaming ingest and running aggregates; analysis: the full run.
"""
