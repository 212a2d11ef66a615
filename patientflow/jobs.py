"""Job registry, keyed by name. Each job takes a SparkSession, a source and keyword options, and returns a DataFrame."""

from patientflow.audits.entry_times import daily_entry_volume, late_entry_profile
from patientflow.audits.links import source_integrity_audit
from patientflow.audits.reports import (
    care_team_mismatches,
    report_fanout_audit,
    visit_exclusion_funnel,
    visit_report_restatement,
)
from patientflow.audits.values import number_conversion_audit, plan_record_faults
from patientflow.leads.attribution import campaign_revenue_attribution
from patientflow.leads.changes import lead_field_changes
from patientflow.leads.crawl import crm_live_fetch, lead_crawl_gaps
from patientflow.leads.deletions import lead_deletion_evidence
from patientflow.leads.discovery import (
    lead_counts_by_stage,
    lead_key_discovery,
    lead_key_profile,
)
from patientflow.leads.ingest import lead_response_ingest
from patientflow.leads.matching import lead_patient_match, lead_source_funnel
from patientflow.leads.sheet import (
    import_leads_tab,
    lead_sheet_csv_load,
    lead_sheet_index,
    overdue_callbacks,
)
from patientflow.leads.sheet_sync import (
    lead_sheet_reconcile,
    lead_sheet_upsert,
    removed_leads_delete,
)
from patientflow.leads.stages import lead_stage_history, lead_stage_win_chance
from patientflow.leads.wide_table import lead_schema_evolution
from patientflow.loads.appointments import appointment_typed_load
from patientflow.loads.extract import source_tables_extract
from patientflow.loads.session_months import session_month_refresh
from patientflow.models.absences import session_absence_prediction
from patientflow.models.conversions import lead_conversion_scoring
from patientflow.models.forecast import visit_volume_forecast
from patientflow.models.renewals import renewal_prediction
from patientflow.models.segments import patient_segments
from patientflow.patients.call_sheet import call_list_screening
from patientflow.patients.care_team import (
    care_team_by_patient,
    care_team_history,
    clinician_caseload,
)
from patientflow.patients.diagnoses import diagnosis_by_patient, diagnosis_plan_outcomes
from patientflow.patients.duplicates import duplicate_patients
from patientflow.patients.erasure import patient_erasure
from patientflow.patients.identity import contact_identity_clusters
from patientflow.patients.merging import patient_merge_apply
from patientflow.patients.overview import patient_overview
from patientflow.patients.phones import approx_heavy_phones, shared_phone_groups
from patientflow.patients.sponsorship import patient_report_eligibility
from patientflow.plans.acquisition import marketer_leaderboard, plan_acquisition_path
from patientflow.plans.coverage import (
    daily_plan_census,
    monthly_earned_revenue,
    plan_cohort_retention,
    plan_coverage_spells,
)
from patientflow.plans.lifecycle import (
    monthly_plan_movement,
    plan_lifecycle_history,
    plan_snapshot_changes,
    plan_status_transitions,
)
from patientflow.plans.release import deidentified_plan_extract
from patientflow.plans.renewals import (
    approx_renewal_gap_quantiles,
    lapsed_plans,
    renewal_survival_curve,
    renewal_worklist,
)
from patientflow.plans.state_history import patient_state_backfill
from patientflow.plans.status_table import plan_status_incremental_merge
from patientflow.plans.usage import plan_session_usage, uncovered_sessions
from patientflow.plans.value import lead_source_lifetime_value
from patientflow.reports.activity_reports import (
    feedback_report_sync,
    session_report_sync,
)
from patientflow.reports.pages import report_pages_publish
from patientflow.reports.partial_sources import publish_servable_reports
from patientflow.reports.plan_report import plan_report_sync, plan_sheet_cells
from patientflow.reports.refresh import report_refresh_run
from patientflow.reports.visit_report import visit_report_sync
from patientflow.sessions.attendance import absence_streaks, staff_session_attendance
from patientflow.sessions.feedback import feedback_last_session, hospital_feedback_trend
from patientflow.streaming.appointments import follow_appointment_changes
from patientflow.streaming.follow_ups import stream_session_feedback
from patientflow.streaming.leads import stream_lead_upsert
from patientflow.streaming.plans import stream_plan_status
from patientflow.streaming.sessions import (
    stream_care_episodes,
    stream_daily_attendance,
    stream_session_report,
)
from patientflow.streaming.visits import stream_visit_dedup
from patientflow.visits.conversion import visit_to_plan_conversion
from patientflow.visits.history import monthly_visit_summary, visit_new_or_old
from patientflow.visits.reach import approx_patient_reach
from patientflow.visits.slots import double_booked_slots

JOBS = {
    job.__name__: job
    for job in (
        visit_report_sync,
        plan_report_sync,
        feedback_report_sync,
        session_report_sync,
        report_refresh_run,
        report_pages_publish,
        publish_servable_reports,
        plan_sheet_cells,
        source_integrity_audit,
        visit_exclusion_funnel,
        report_fanout_audit,
        visit_report_restatement,
        care_team_mismatches,
        number_conversion_audit,
        plan_record_faults,
        late_entry_profile,
        daily_entry_volume,
        lead_sheet_index,
        lead_key_discovery,
        lead_sheet_upsert,
        removed_leads_delete,
        lead_response_ingest,
        lead_counts_by_stage,
        lead_key_profile,
        crm_live_fetch,
        lead_sheet_csv_load,
        lead_crawl_gaps,
        lead_schema_evolution,
        lead_patient_match,
        lead_source_funnel,
        lead_stage_history,
        lead_field_changes,
        overdue_callbacks,
        lead_sheet_reconcile,
        lead_stage_win_chance,
        import_leads_tab,
        lead_deletion_evidence,
        campaign_revenue_attribution,
        source_tables_extract,
        appointment_typed_load,
        session_month_refresh,
        plan_lifecycle_history,
        lapsed_plans,
        plan_acquisition_path,
        plan_status_incremental_merge,
        plan_snapshot_changes,
        patient_state_backfill,
        monthly_plan_movement,
        plan_cohort_retention,
        renewal_worklist,
        daily_plan_census,
        plan_coverage_spells,
        plan_session_usage,
        uncovered_sessions,
        lead_source_lifetime_value,
        monthly_earned_revenue,
        marketer_leaderboard,
        renewal_survival_curve,
        plan_status_transitions,
        approx_renewal_gap_quantiles,
        deidentified_plan_extract,
        visit_new_or_old,
        monthly_visit_summary,
        visit_to_plan_conversion,
        double_booked_slots,
        approx_patient_reach,
        staff_session_attendance,
        hospital_feedback_trend,
        absence_streaks,
        feedback_last_session,
        care_team_by_patient,
        diagnosis_by_patient,
        patient_report_eligibility,
        care_team_history,
        clinician_caseload,
        patient_overview,
        shared_phone_groups,
        duplicate_patients,
        diagnosis_plan_outcomes,
        contact_identity_clusters,
        approx_heavy_phones,
        patient_merge_apply,
        patient_erasure,
        call_list_screening,
        stream_session_report,
        stream_visit_dedup,
        stream_daily_attendance,
        stream_plan_status,
        stream_lead_upsert,
        stream_session_feedback,
        stream_care_episodes,
        follow_appointment_changes,
        renewal_prediction,
        session_absence_prediction,
        lead_conversion_scoring,
        visit_volume_forecast,
        patient_segments,
    )
}
