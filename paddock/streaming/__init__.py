"""Structured Streaming jobs.

revisions  apply the run revision feed to the stored runs table
returns    keep the jockey-by-course return table current as runs arrive
pace       keep the per-run pace table current, correcting rows that late
           runs change

Each job reads its source with the declared all-text schema, keeps progress
(and aggregate state) in a checkpoint folder under the shared work folder,
and writes through ``foreachBatch`` with idempotent writes, so a stop and
restart neither loses a batch nor applies one twice in effect.
"""
