"""All query plans by name, for tools that run them over a data folder."""

from __future__ import annotations

from supportlens.plans import account_queries as aq
from supportlens.plans import enrichment_queries as eq
from supportlens.plans import dashboard as db
from supportlens.plans import meeting_jobs as mj
from supportlens.plans import meeting_queries as mq
from supportlens.plans import report_queries as rq
from supportlens.plans import ticket_queries as tq
from supportlens.streaming import incremental_meetings as im
from supportlens.streaming import reply_merge_stream as rms
from supportlens.streaming import weekly_kpis_stream as wks

QUERIES = {
    "ticket_scan": tq.ticket_scan,
    "product_catalogue": tq.product_catalogue,
    "current_labels": tq.current_labels,
    "enriched_tickets": tq.enriched_tickets,
    "ttc_seconds": tq.ttc_seconds,
    "speed_percentile": tq.speed_percentile,
    "approx_speed_percentile": tq.approx_speed_percentile,
    "approx_ttc_quantiles": tq.approx_ttc_quantiles,
    "ticket_weeks": tq.ticket_weeks,
    "ticket_customer": tq.ticket_customer,
    "label_normalize": tq.label_normalize,
    "transcript_filter": tq.transcript_filter,
    "ticket_data_issues": tq.ticket_data_issues,
    "run_summary": rq.run_summary,
    "label_distribution": rq.label_distribution,
    "kpi_totals": rq.kpi_totals,
    "sentiment_index": rq.sentiment_index,
    "avg_time_to_close": rq.avg_time_to_close,
    "weekly_kpis": rq.weekly_kpis,
    "weekly_product_quality": rq.weekly_product_quality,
    "weekly_experience_quality": rq.weekly_experience_quality,
    "weekly_sentiment": rq.weekly_sentiment,
    "customer_sentiment": rq.customer_sentiment,
    "customer_speed": rq.customer_speed,
    "customer_weekly_sentiment": rq.customer_weekly_sentiment,
    "customer_scorecard": rq.customer_scorecard,
    "sentiment_ranking": rq.sentiment_ranking,
    "speed_ranking": rq.speed_ranking,
    "feature_requests": rq.feature_requests,
    "company_meeting_coverage": rq.company_meeting_coverage,
    "product_issues": aq.product_issues,
    "feature_request_groups": aq.feature_request_groups,
    "customer_meeting_briefs": aq.customer_meeting_briefs,
    "follow_up_delivery_status": aq.follow_up_delivery_status,
    "pending_tickets": eq.pending_tickets,
    "limit_pending": eq.limit_pending,
    "enrichment_backlog": eq.enrichment_backlog,
    "catalogue_block": eq.catalogue_block,
    "ticket_prompts": eq.ticket_prompts,
    "classify_tickets": eq.classify_tickets,
    "parse_ticket_replies": eq.parse_ticket_replies,
    "reply_outcomes": eq.reply_outcomes,
    "assemble_enriched": eq.assemble_enriched,
    "upsert_results": eq.upsert_results,
    "failed_labels": eq.failed_labels,
    "model_error_rates": eq.model_error_rates,
    "label_history": eq.label_history,
    "meeting_doc_scan": mq.meeting_doc_scan,
    "recent_docs": mq.recent_docs,
    "find_doc": mq.find_doc,
    "new_meeting_docs": mq.new_meeting_docs,
    "meeting_time": mq.meeting_time,
    "current_calendar_events": mq.current_calendar_events,
    "calendar_candidates": mq.calendar_candidates,
    "best_calendar_event": mq.best_calendar_event,
    "meeting_attendees": mq.meeting_attendees,
    "contact_email_index": mq.contact_email_index,
    "match_contacts": mq.match_contacts,
    "duplicate_contacts": mq.duplicate_contacts,
    "meeting_participants": mq.meeting_participants,
    "follow_up_prompts": mq.follow_up_prompts,
    "draft_follow_ups": mj.draft_follow_ups,
    "parse_follow_up_replies": mq.parse_follow_up_replies,
    "meeting_records": mq.meeting_records,
    "call_outbox": mj.call_outbox,
    "call_associations": mj.call_associations,
    "draft_outbox": mj.draft_outbox,
    "append_meeting_log": mj.append_meeting_log,
    "meeting_log_scan": mq.meeting_log_scan,
    "meeting_log_view": mq.meeting_log_view,
    "duplicate_follow_ups": mq.duplicate_follow_ups,
    "meeting_counts": mq.meeting_counts,
    "meeting_follow_up": mj.meeting_follow_up,
    "meeting_refresh": mj.meeting_refresh,
    "follow_up_latest_doc": mj.follow_up_latest_doc,
    "follow_up_named_doc": mj.follow_up_named_doc,
    "write_enriched": eq.write_enriched,
    "support_dashboard": db.support_dashboard,
    "weekly_kpis_stream": wks.weekly_kpis_stream,
    "reply_merge_stream": rms.reply_merge_stream,
    "incremental_meetings": im.incremental_meetings,
}
