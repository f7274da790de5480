"""Published column names and types of every report, as Spark DDL."""

SCHEMAS = {
    "arr_bridge_by_segment": (
        "period_start date, period_end date, segment string, opening_arr_usd decimal(38,8), "
        "ending_arr_usd decimal(38,8), new_arr decimal(38,8), expansion_arr decimal(38,8), "
        "contraction_arr decimal(38,8), churn_arr decimal(38,8), net_new_arr decimal(38,8), "
        "opening_accounts bigint, ending_accounts bigint"
    ),
    "account_360": (
        "account_id string, account_name string, domain string, region string, segment string, "
        "industry string, parent_account_id string, parent_account_name string, root_account_id string, "
        "root_account_name string, hierarchy_depth int, arr_usd decimal(38,8), "
        "next_contract_event_date date, days_to_contract_event int, jan_feb_monthly_events double, "
        "apr_jun_monthly_events double, usage_ratio_post_vs_pre double, apr_jun_monthly_users double, "
        "latest_health_month date, health_score double, renewal_risk string, open_tickets int, "
        "csm_user_id string, targeted_reengagement_candidate boolean"
    ),
    "account_arr": (
        "account_id string, arr_usd decimal(38,8), next_contract_event_date date, days_to_contract_event int"
    ),
    "account_hierarchy": (
        "account_id string, root_account_id string, hierarchy_depth int, hierarchy_path string"
    ),
    "active_arr": (
        "as_of date, active_arr_usd decimal(38,8), active_accounts bigint"
    ),
    "arr_account_monthly": (
        "account_id string, month_end date, arr_usd decimal(38,8), active_subscription_lines bigint"
    ),
    "arr_bridge": (
        "period_start date, period_end date, opening_arr_usd decimal(38,8), ending_arr_usd decimal(38,8), "
        "new_arr decimal(38,8), expansion_arr decimal(38,8), contraction_arr decimal(38,8), "
        "churn_arr decimal(38,8), net_new_arr decimal(38,8), opening_accounts bigint, ending_accounts bigint"
    ),
    "arr_cohort_retention": (
        "cohort_quarter date, month_end date, months_since int, accounts bigint, "
        "opening_arr_usd decimal(38,8), ending_arr_usd decimal(38,8), nrr double"
    ),
    "arr_reactivation_split": (
        "period_start date, period_end date, new_logo_arr decimal(38,8), new_logo_accounts bigint, "
        "reactivation_arr decimal(38,8), reactivation_accounts bigint"
    ),
    "arr_stale_rate_fallback": (
        "account_id string, arr_usd decimal(38,8), active_lines bigint, max_rate_age_days int"
    ),
    "arr_trend": (
        "month_end date, arr_usd decimal(38,8), active_accounts bigint"
    ),
    "audit_close_before_create": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_currency_mismatch": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_duplicate_events": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_duplicate_snapshots": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_future_active_successors": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_future_events": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_future_transitions": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_health_coverage": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_missing_history": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_missing_region": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_missing_segment": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_nonpositive_amount": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_rate_limits": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_replaced_terms": (
        "issue string, severity string, affected_rows bigint"
    ),
    "audit_report": (
        "severity_rank int, severity string, issue string, affected_rows bigint, handling string, "
        "escalate string"
    ),
    "audit_shared_domains": (
        "issue string, severity string, affected_rows bigint"
    ),
    "average_precision": (
        "average_precision double"
    ),
    "bookings_forecast": (
        "current_open_growth_pipeline_usd double, forecast_expected_usd double, forecast_p10_usd double, "
        "forecast_p50_usd double, forecast_p90_usd double, holdout_auc double, "
        "holdout_average_precision double, holdout_brier double, holdout_expected_bookings_usd double, "
        "holdout_actual_bookings_usd double, holdout_error_pct double, training_rows bigint, "
        "holdout_rows bigint, current_scored_opportunities bigint"
    ),
    "bookings_interval": (
        "trials bigint, p10_usd double, p50_usd double, p90_usd double"
    ),
    "bookings_won": (
        "window_start date, window_end date, new_business_won_usd decimal(38,8), won_deals bigint"
    ),
    "boundary_arr": (
        "period_start date, period_end date, account_id string, opening_arr_usd decimal(38,8), "
        "ending_arr_usd decimal(38,8)"
    ),
    "brier_score": (
        "brier_score double"
    ),
    "capture_loss": (
        "pre_daily_events double, incident_daily_events double, post_daily_events double, "
        "incident_days bigint, incident_events bigint, expected_events double, capture_loss_pct double, "
        "missing_events double"
    ),
    "check_cutoff": (
        "check_name string, violations bigint"
    ),
    "check_foreign_key": (
        "check_name string, violations bigint"
    ),
    "check_no_overlap": (
        "check_name string, violations bigint"
    ),
    "check_not_blank": (
        "check_name string, violations bigint"
    ),
    "check_outcome_flags": (
        "check_name string, violations bigint"
    ),
    "check_reconciles": (
        "check_name string, violations bigint"
    ),
    "check_unique": (
        "check_name string, violations bigint"
    ),
    "check_valid_interval": (
        "check_name string, violations bigint"
    ),
    "check_value_range": (
        "check_name string, violations bigint"
    ),
    "classify_accounts": (
        "account_id string, account_name string, domain string, is_deleted boolean, "
        "is_internal_test boolean, is_commercial_account boolean"
    ),
    "classify_arr_movement": (
        "period_start date, period_end date, account_id string, opening_arr_usd decimal(38,8), "
        "ending_arr_usd decimal(38,8), new_arr decimal(38,8), expansion_arr decimal(38,8), "
        "contraction_arr decimal(38,8), churn_arr decimal(38,8)"
    ),
    "clean_accounts": (
        "account_id string, account_name string, domain string, region string, segment string, "
        "industry string, owner_user_id string, created_at timestamp_ntz, is_deleted boolean, "
        "parent_account_id string, billing_currency string"
    ),
    "clean_fx_rates": (
        "rate_date date, currency string, rate_to_usd decimal(12,6)"
    ),
    "clean_opportunities": (
        "opportunity_id string, account_id string, opportunity_name string, owner_user_id string, "
        "opportunity_type string, amount decimal(18,2), currency string, created_date date, "
        "close_date date, stage_name string, is_closed boolean, is_won boolean, forecast_category string, "
        "lead_source string, is_monetary_valid boolean"
    ),
    "clean_stage_history": (
        "history_id string, opportunity_id string, from_stage string, to_stage string, "
        "changed_at timestamp_ntz, changed_by_user_id string"
    ),
    "clean_subscriptions": (
        "subscription_id string, account_id string, source_opportunity_id string, product_name string, "
        "arr decimal(18,2), currency string, term_start_date date, term_end_date date, "
        "billing_frequency string, status string, replaced_by_subscription_id string"
    ),
    "clean_users": (
        "user_id string, full_name string, email string, role string, manager_user_id string, "
        "region string, team string, hire_date date, is_active boolean"
    ),
    "contract_report": (
        "check_name string, expected bigint, actual bigint, status string"
    ),
    "dedupe_events": (
        "event_id string, account_id string, user_email string, event_name string, event_ts timestamp_ntz, "
        "event_date date, session_id string, ingest_seq bigint, is_future_event boolean"
    ),
    "dedupe_health": (
        "snapshot_id string, account_id string, snapshot_month date, health_score double, "
        "csm_user_id string, renewal_risk string, open_tickets int, source_page int, source_request string"
    ),
    "dim_account": (
        "account_id string, account_name string, domain string, region string, segment string, "
        "industry string, owner_user_id string, is_deleted boolean, parent_account_id string, "
        "billing_currency string, is_internal_test boolean, is_commercial_account boolean, "
        "root_account_id string, hierarchy_depth int, hierarchy_path string, parent_account_name string, "
        "root_account_name string"
    ),
    "effective_terms": (
        "subscription_id string, account_id string, product_name string, arr decimal(18,2), "
        "currency string, term_start_date date, term_end_date date, status string, "
        "replaced_by_subscription_id string, replacement_start_date date, effective_end_date date"
    ),
    "engagement_analysis": (
        "pre_incident_daily_events double, incident_daily_events double, post_incident_daily_events double, "
        "estimated_capture_loss_pct double, estimated_missing_events bigint, jan_feb_daily_events double, "
        "apr_jun_daily_events double, apr_jun_vs_jan_feb_pct double, targeted_accounts bigint, "
        "targeted_arr_usd double"
    ),
    "engagement_daily": (
        "event_date date, events bigint, active_accounts bigint, active_users bigint, sessions bigint"
    ),
    "engagement_daily_approx": (
        "event_date date, events bigint, active_accounts bigint, active_users bigint, sessions bigint"
    ),
    "enrich_opportunities": (
        "opportunity_id string, account_id string, opportunity_type string, amount decimal(18,2), "
        "currency string, created_date date, close_date date, stage_name string, is_closed boolean, "
        "is_won boolean, lead_source string, is_monetary_valid boolean, is_commercial_account boolean, "
        "is_internal_test boolean, account_is_deleted boolean, first_close_stage string, "
        "first_close_transition_date date, resolved_close_date date, state_closed_date date, "
        "stage_asof string, stage_asof_changed_date date, amount_usd_asof decimal(31,8), "
        "amount_usd_at_close decimal(31,8)"
    ),
    "family_arr_rollup": (
        "account_id string, root_account_id string, own_arr_usd decimal(38,8), "
        "subtree_arr_usd decimal(38,8), subtree_accounts bigint"
    ),
    "first_close_transition": (
        "opportunity_id string, first_close_stage string, first_close_transition_date date, "
        "first_close_at timestamp_ntz"
    ),
    "flag_future_events": (
        "event_id string, ingest_seq bigint, event_ts timestamp_ntz, is_future_event boolean"
    ),
    "flatten_health_pages": (
        "extract_id string, chain_position int, item_index int, source_request string, source_page int, "
        "snapshot_id string, account_id string, snapshot_month date, health_score double, "
        "csm_user_id string, renewal_risk string, open_tickets int"
    ),
    "forecast_backtest": (
        "holdout_expected_bookings_usd double, holdout_actual_bookings_usd double, "
        "holdout_error_pct double, current_open_growth_pipeline_usd double, forecast_expected_usd double, "
        "training_rows bigint, holdout_rows bigint, current_scored_opportunities bigint"
    ),
    "forecast_deal_snapshots": (
        "snapshot_date date, split string, opportunity_id string, account_id string, "
        "opportunity_type string, lead_source string, amount decimal(18,2), currency string"
    ),
    "headline_metrics": (
        "as_of_date date, active_arr_usd decimal(38,2), active_customer_accounts bigint, "
        "q2_new_business_won_usd decimal(38,2), ttm_new_business_wins bigint, "
        "ttm_new_business_decisions bigint, ttm_new_business_win_rate double, "
        "open_growth_pipeline_usd decimal(38,2), valued_open_opportunities bigint, "
        "open_opportunities bigint, pipeline_coverage double, pipeline_coverage_note string"
    ),
    "health_monthly": (
        "snapshot_month date, avg_health_score double, high_risk_accounts bigint, scored_accounts bigint"
    ),
    "health_snapshots_merge": (
        "snapshot_id string, account_id string, snapshot_month date, health_score double, "
        "csm_user_id string, renewal_risk string, open_tickets int, source_page int, source_request string"
    ),
    "incident_loss_by_group": (
        "dimension string, value string, pre_daily_events double, post_daily_events double, "
        "incident_events bigint, expected_events double, capture_loss_pct double"
    ),
    "ingest_sources": (
        "source string, request string, status string, row_count bigint, detail string, "
        "ingested_at_utc timestamp_ntz"
    ),
    "label_wins": (
        "snapshot_date date, opportunity_id string, won_92d boolean, won_amount_92d double"
    ),
    "latest_fx_rates": (
        "currency string, observed_date date, rate_to_usd decimal(12,6), stale_days int"
    ),
    "latest_health": (
        "account_id string, latest_health_month date, health_score double, renewal_risk string, "
        "open_tickets int, csm_user_id string, snapshot_id string"
    ),
    "month_end_spine": (
        "month_end date, currencies_with_rate bigint"
    ),
    "open_deal_value": (
        "as_of date, open_pipeline_usd decimal(38,8), valued_open_opportunities bigint, "
        "open_opportunities bigint"
    ),
    "open_deals_by_stage": (
        "stage_asof string, stage_order int, opportunity_count bigint, pipeline_usd decimal(38,8), "
        "new_business_pipeline_usd decimal(38,8), expansion_pipeline_usd decimal(38,8)"
    ),
    "open_opportunities": (
        "opportunity_id string, opportunity_type string, stage_asof string, is_monetary_valid boolean, "
        "amount_usd_asof decimal(31,8)"
    ),
    "opportunity_amount_usd_asof": (
        "opportunity_id string, currency string, amount decimal(18,2), amount_usd_asof decimal(31,8)"
    ),
    "opportunity_amount_usd_at_close": (
        "opportunity_id string, resolved_close_date date, amount decimal(18,2), "
        "amount_usd_at_close decimal(31,8)"
    ),
    "parent_child_arr": (
        "parent_account_id string, parent_account_name string, child_account_id string, "
        "child_account_name string, parent_arr_usd decimal(38,8), child_arr_usd decimal(38,8), "
        "child_is_deleted boolean"
    ),
    "read_event_log": (
        "event_id string, account_id string, user_email string, event_name string, event_ts timestamp_ntz, "
        "session_id string, source_file string, ingest_seq bigint"
    ),
    "reengagement_candidates": (
        "account_id string, account_name string, region string, segment string, arr_usd decimal(38,8), "
        "jan_feb_monthly_events double, apr_jun_monthly_events double, usage_ratio_post_vs_pre double, "
        "health_score double, renewal_risk string, days_to_contract_event int, next_contract_event_date date"
    ),
    "renewal_calendar": (
        "end_month date, renewal_risk string, accounts bigint, "
        "ending_arr_usd decimal(38,8), secured_arr_usd decimal(38,8)"
    ),
    "resolve_close_dates": (
        "opportunity_id string, created_date date, close_date date, is_closed boolean, "
        "first_close_transition_date date, resolved_close_date date, state_closed_date date"
    ),
    "resolve_cursor_chain": (
        "extract_id string, chain_position int, request string, status int, next_request string"
    ),
    "retention_rates": (
        "period_start date, period_end date, opening_arr_usd decimal(38,8), grr double, nrr double"
    ),
    "roc_auc": (
        "roc_auc double, positives bigint, negatives bigint"
    ),
    "sales_cycle_days": (
        "window_start date, window_end date, won_deals bigint, avg_cycle_days double, "
        "median_cycle_days double"
    ),
    "score_open_deals": (
        "opportunity_id string, account_id string, opportunity_type string, stage_asof string, "
        "lead_source string, amount_usd double, p_win_next_92d double, expected_bookings_usd double"
    ),
    "snapshot_features": (
        "snapshot_date date, opportunity_id string, stage_asof string, age_days int, stage_age_days int, "
        "amount_usd double, log_amount double, opportunity_type string, lead_source string, region string, "
        "segment string"
    ),
    "stage_asof": (
        "opportunity_id string, stage_asof string, stage_asof_changed_date date"
    ),
    "stage_conversion_rates": (
        "stage_name string, reached bigint, converted bigint, conversion_rate double"
    ),
    "top_relationships": (
        "parent_account_id string, parent_account_name string, child_account_id string, "
        "child_account_name string, parent_arr_usd decimal(38,8), child_arr_usd decimal(38,8), "
        "pair_arr_usd decimal(38,8)"
    ),
    "usage_account_monthly": (
        "account_id string, usage_month date, event_count bigint, active_users bigint, session_count bigint"
    ),
    "usage_completeness_monitor": (
        "event_date date, events bigint, active_accounts bigint, trailing_mean_events double, "
        "completeness_ratio double, is_incomplete boolean"
    ),
    "usage_events_incremental_merge": (
        "event_id string, account_id string, user_email string, event_name string, event_ts timestamp_ntz, "
        "event_date date, session_id string, ingest_seq bigint, is_future_event boolean"
    ),
    "usage_events_stream_dedupe": (
        "event_id string, account_id string, user_email string, event_name string, event_ts timestamp_ntz, "
        "event_date date, session_id string, ingest_seq bigint, is_future_event boolean"
    ),
    "usage_run_rate": (
        "account_id string, jan_feb_monthly_events double, apr_jun_monthly_events double, "
        "apr_jun_monthly_users double, usage_ratio_post_vs_pre double"
    ),
    "win_rate": (
        "window_start date, window_end date, wins bigint, decisions bigint, win_rate double"
    ),
    "pipeline_velocity": (
        "segment string, entry_quarter date, stage_name string, deals bigint, avg_days double, "
        "median_days double, still_in_stage bigint"
    ),
    "sales_team_scorecard": (
        "manager_user_id string, full_name string, team_size bigint, new_business_won_usd decimal(38,8), wins bigint, "
        "decisions bigint, win_rate double, open_pipeline_usd decimal(38,8), open_deals bigint"
    ),
    "open_deals_bridge": (
        "quarter_start date, quarter_end date, opening_usd decimal(38,8), created_usd decimal(38,8), "
        "won_usd decimal(38,8), lost_usd decimal(38,8), ending_usd decimal(38,8), opening_deals bigint, "
        "created_deals bigint, won_deals bigint, lost_deals bigint, ending_deals bigint"
    ),
    "crm_billing_reconciliation": (
        "subscription_id string, opportunity_id string, status string, arr decimal(18,2), "
        "arr_currency string, amount decimal(18,2), amount_currency string"
    ),
    "audit_findings": "issue string, record_id string, affected_rows bigint",
    "forecast_rolling_backtest": (
        "snapshot_date date, training_rows bigint, scored_rows bigint, expected_bookings_usd double, "
        "actual_bookings_usd double, error_pct double, roc_auc double, brier_score double"
    ),
    "arr_reconciliation": (
        "subscription_id string, account_id string, by_status boolean, by_dates boolean, signed boolean, "
        "reason string, arr_usd decimal(38,8)"
    ),
    "customer_definition_impact": (
        "period_start date, period_end date, definition string, opening_customers bigint, ending_customers bigint, "
        "opening_arr_usd decimal(38,8), grr double, nrr double"
    ),
    "reengagement_backtest": (
        "snapshot_date date, usage_fell boolean, at_risk boolean, accounts bigint, lost_accounts bigint, "
        "opening_arr_usd decimal(38,8), ending_arr_usd decimal(38,8), nrr double"
    ),
    "churn_forecast": (
        "snapshot_date date, account_id string, arr_usd decimal(38,8), p_churn double, expected_loss_usd double, "
        "churned boolean"
    ),
    "usage_refresh": (
        "account_id string, usage_month date, old_event_count bigint, new_event_count bigint, "
        "old_active_users bigint, new_active_users bigint, old_session_count bigint, new_session_count bigint"
    ),
}
