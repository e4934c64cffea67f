"""Registry of all jobs, keyed by name."""

from wikiops.plans.categories.refresh import refresh_categories_after_edits
from wikiops.plans.categories.structure import (
    category_cycles,
    category_sizes,
    container_category_descendants,
)
from wikiops.plans.daily_runs import carry_edits_between_runs, run_jobs_on_changing_wiki
from wikiops.plans.history.pages import (
    no_net_change_revisions,
    noticeboard_case_history,
)
from wikiops.plans.history.trust import (
    extract_trusted_lists,
    redirects_trusted_when_saved,
    trusted_list_history,
)
from wikiops.plans.learning.risks import learn_redirect_deletion_risk, learn_revert_risk
from wikiops.plans.learning.subcategories import (
    evaluate_subcategory_suggestions,
    suggest_subcategories,
)
from wikiops.plans.links.connectivity import (
    article_islands,
    article_link_rank,
    link_distance_from_main_page,
)
from wikiops.plans.links.exposure import (
    approx_category_linkers,
    approx_most_linked_targets,
)
from wikiops.plans.links.orphans import (
    orphan_tag_corrections,
    orphans_linked_via_redirects,
    suggest_orphan_link_sources,
)
from wikiops.plans.maintenance import run_maintenance_jobs
from wikiops.plans.publishing import publish_reports_and_logs
from wikiops.plans.redirects.targets import (
    equivalent_title_groups,
    resolve_redirect_chains,
)
from wikiops.plans.redirects.triage import (
    classify_redirect_titles,
    near_miss_redirects,
    redirect_rule_yield,
    triaged_redirects,
    trusted_list_nominees,
)
from wikiops.plans.reminders.delivery import (
    append_talk_messages,
    backfill_missed_reminders,
    send_due_reminders,
)
from wikiops.plans.reminders.health import (
    explode_reminder_schedules,
    reminder_subscribers,
)
from wikiops.plans.reports.follow_up import (
    draft_report_changes,
    excluded_draft_categories,
    misfiled_page_worklist,
    mixed_namespace_categories,
)
from wikiops.plans.reports.ranked import (
    draft_polluted_categories,
    linked_orphans,
    populated_container_categories,
    populated_disambiguation_categories,
    render_report_pages,
)
from wikiops.plans.review.new_pages import (
    apply_triage_actions,
    patrol_redirects,
    unreview_unearned_autopatrols,
    write_audit_logs,
)
from wikiops.plans.review.pending import (
    accept_unchanged_pending,
    clear_accepted_pending,
)
from wikiops.plans.review.statistics import (
    approx_review_wait_quantiles,
    global_group_reviews,
    review_backlog_by_day,
)
from wikiops.plans.rewrites.rollbacks import roll_back_faulty_edits
from wikiops.plans.rewrites.scheduled import (
    apply_page_edits,
    disable_draft_categories,
    fix_stub_names,
    preview_edits,
    release_closed_cases,
    reset_sandbox_pages,
)
from wikiops.plans.rewrites.sweeps import (
    find_repeating_edits,
    rewrite_outside_protected_spans,
    stub_fix_reach,
    sweep_untracked_drafts,
)
from wikiops.plans.snapshots.dumps import import_history_dump
from wikiops.plans.snapshots.indexing import index_current_texts, index_revision_digests
from wikiops.plans.snapshots.loading import load_wiki_snapshot
from wikiops.plans.snapshots.lookups import (
    check_snapshot_references,
    fetch_text_by_title,
)
from wikiops.plans.snapshots.replicas import (
    copy_replica_snapshot,
    scan_replica_database,
)
from wikiops.streaming.edits import (
    stream_case_cleanup,
    stream_draft_fixes,
    stream_sandbox_resets,
)
from wikiops.streaming.pages import stream_page_upserts
from wikiops.streaming.pending import stream_pending_accepts, stream_pending_spells
from wikiops.streaming.redirects import stream_redirect_load, stream_redirect_triage
from wikiops.streaming.reminders import stream_daily_reminders
from wikiops.streaming.reverts import stream_quick_reverts

_JOB_FUNCTIONS = (
    draft_polluted_categories,
    populated_container_categories,
    populated_disambiguation_categories,
    linked_orphans,
    render_report_pages,
    misfiled_page_worklist,
    draft_report_changes,
    mixed_namespace_categories,
    excluded_draft_categories,
    patrol_redirects,
    unreview_unearned_autopatrols,
    write_audit_logs,
    apply_triage_actions,
    accept_unchanged_pending,
    clear_accepted_pending,
    review_backlog_by_day,
    approx_review_wait_quantiles,
    global_group_reviews,
    fix_stub_names,
    disable_draft_categories,
    release_closed_cases,
    reset_sandbox_pages,
    preview_edits,
    apply_page_edits,
    sweep_untracked_drafts,
    rewrite_outside_protected_spans,
    find_repeating_edits,
    stub_fix_reach,
    roll_back_faulty_edits,
    send_due_reminders,
    append_talk_messages,
    backfill_missed_reminders,
    explode_reminder_schedules,
    reminder_subscribers,
    run_maintenance_jobs,
    carry_edits_between_runs,
    run_jobs_on_changing_wiki,
    publish_reports_and_logs,
    triaged_redirects,
    classify_redirect_titles,
    redirect_rule_yield,
    trusted_list_nominees,
    near_miss_redirects,
    resolve_redirect_chains,
    equivalent_title_groups,
    no_net_change_revisions,
    noticeboard_case_history,
    extract_trusted_lists,
    trusted_list_history,
    redirects_trusted_when_saved,
    category_sizes,
    container_category_descendants,
    category_cycles,
    refresh_categories_after_edits,
    orphan_tag_corrections,
    orphans_linked_via_redirects,
    suggest_orphan_link_sources,
    article_islands,
    link_distance_from_main_page,
    article_link_rank,
    approx_category_linkers,
    approx_most_linked_targets,
    learn_redirect_deletion_risk,
    learn_revert_risk,
    suggest_subcategories,
    evaluate_subcategory_suggestions,
    load_wiki_snapshot,
    index_current_texts,
    index_revision_digests,
    import_history_dump,
    check_snapshot_references,
    fetch_text_by_title,
    scan_replica_database,
    copy_replica_snapshot,
    stream_redirect_triage,
    stream_redirect_load,
    stream_pending_accepts,
    stream_pending_spells,
    stream_case_cleanup,
    stream_draft_fixes,
    stream_sandbox_resets,
    stream_page_upserts,
    stream_daily_reminders,
    stream_quick_reverts,
)
JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
