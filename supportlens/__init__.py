"""supportlens: customer-support analytics as Spark jobs.

Three families of jobs share one package:

* ticket enrichment: rank each ticket's time to close, label transcripts with a
  pluggable model (resumable, failures kept as data) and merge the labels into
  the enriched ticket table;
* support analytics: KPIs, gauges, weekly series, customer rankings and the
  feature-request list, all computed from one analytics view;
* meeting follow-up: match meeting notes to calendar events and CRM contacts,
  build call records, e-mail drafts and the meeting log.

Every operator takes DataFrames and keyword options and returns a DataFrame;
query plans that read whole tables live in :mod:`supportlens.plans`.
"""

__all__ = ["session"]
