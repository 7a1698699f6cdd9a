"""Schema definitions for all input tables."""

import re

# Metadata columns added to a statement line at ingestion. All other columns are supplied by the lender.
ENVELOPE_COLUMNS = ("line_id", "statement_month", "delivered_at", "telco", "sheet")

_STATEMENT_LINE_SCHEMA = "line_id bigint, statement_month date, delivered_at timestamp"

SCHEMAS = {
    # One row per lead offered to a lender. Rows with the same lead_id are duplicates.
    "leads": """
        lead_id bigint, telco_lead_id bigint, phone_number string, bank_code string, bound_code string, score int,
        score_range string, telco_code string, created_at timestamp, sent_at timestamp, was_sent boolean,
        send_info string, other string, pre_scoring_data string
    """,
    # One row per loan request on our own site, with the marketing tags from sign-up.
    "lead_trails": """
        loan_id bigint, lead_id bigint, reg_id bigint, otp_id bigint,
        signup_source string, utm_source string, utm_campaign string
    """,
    # The commission lender's statements, one loan per line.
    "commission_claims": f"""
        {_STATEMENT_LINE_SCHEMA}, lead_id bigint, sent_date date, contract_no string, product_name string,
        loan_amount decimal(20,4), commission decimal(20,4), disbursed_date date, address string
    """,
    # The multichannel lender's lead qualification results, one statement per month and carrier.
    "lead_feedback": f"""
        {_STATEMENT_LINE_SCHEMA}, telco string, lead_id bigint,
        qualify_flag string, duplicate_data string, reason string, submit_data string
    """,
    # The multichannel lender's loans, one statement per month and carrier.
    "channel_claims": f"""
        {_STATEMENT_LINE_SCHEMA}, telco string, lead_id bigint, phone_number string, no_of_days double,
        loanamount decimal(20,4), disburse_date timestamp, fee_non_vat decimal(20,4), fee_vat decimal(20,4)
    """,
    # The tiered lender's loan and card sheets. Every cell is a string, and there is no lead id.
    "tiered_claims": f"""
        {_STATEMENT_LINE_SCHEMA}, sheet string, app_id_c string, product_detail string, phone_number string,
        customer_name string, national_id string, score_band string, dist_date string, disb_amt string,
        card_limit string, introducer_fee string
    """,
    # One row per card application, with its funnel progress and the lender's card status.
    "applications": """
        application_id bigint, lead_unique_token string, lead_phone_number string, lead_product_code string,
        lead_telco_code string, lead_client_code string, lead_created_at timestamp, created_at timestamp,
        id_number string, other_id_number string, state_info string, mkt_channel string, mkt_channel_group string,
        utm_campaign string, age int, career string, salary_payment_type string, current_job string,
        current_province string, current_district string, verdict_group string, has_card_issued int,
        has_card_active int, first_card_issued_at timestamp, first_card_active_at timestamp, sms_offer_check string,
        is_actived int, uw_approved_date date, card_active_date date, card_status string
    """,
    # One row per issued card. The table has no primary key.
    "cards": """
        lead_unique_token string, cif string, card_no string, smv_card_category string,
        smv_issued_at timestamp, smv_active_at timestamp
    """,
    # Application events: service calls, submissions to the lender, and signings.
    "application_log": """
        log_id bigint, application_id bigint, kind string, created_at timestamp, status string,
        push_type string, transaction_id string, result_data string
    """,
    # One row per request through the carrier gateway.
    "gateway_requests": """
        request_id bigint, created_at timestamp, client_code string, request_type string,
        downstream_param string, offer_result string
    """,
    # The signature vendor's workbooks, one file per row.
    "vendor_files": "file_name string, landed_at timestamp, file_bytes binary",
    # The lenders' statement workbooks, one file per row.
    "lender_files": "file_name string, landed_at timestamp, file_bytes binary",
    # Manually maintained lookup lists and ordered text matching rules.
    "rule_book": """
        rule_id bigint, rule_set string, field_name string, match_kind string, match_text string, outcome string
    """,
}

STATEMENT_TABLES = (
    "commission_claims",
    "lead_feedback",
    "channel_claims",
    "tiered_claims",
)

# The source location of a statement line in the lenders' workbooks.
LINEAGE_COLUMNS = ("file_name", "sheet_name", "row_no")
LINEAGE_SCHEMA = "file_name string, sheet_name string, row_no int"

# The data type of each lender-supplied column across all statement tables.
CELL_TYPES = {
    name: data_type
    for table in STATEMENT_TABLES
    for name, data_type in re.findall(r"(\w+) (\w+(?:\(.*?\))?)", SCHEMAS[table])
    if name not in ENVELOPE_COLUMNS
}

# A parsed workbook line for any statement table. Unparseable cells are null and listed in bad_columns.
LINE_SCHEMA = f"""
    {LINEAGE_SCHEMA}, table_name string, status string, bad_columns string, statement_month date, delivered_at timestamp,
    telco string, sheet string, {", ".join(map(" ".join, CELL_TYPES.items()))}
"""

# A manual correction for one unparseable cell, given as a text cell value. A null or empty value clears the cell.
CORRECTION_SCHEMA = f"{LINEAGE_SCHEMA}, column_name string, value string"

FILES = "intake/files"
QUARANTINE = "intake/quarantine"
CORRECTIONS = "intake/corrections"

# The tables that workbook and correction loads append to.
LOADED_SCHEMAS = {
    **{table: f"{SCHEMAS[table]}, {LINEAGE_SCHEMA}" for table in STATEMENT_TABLES},
    FILES: """
        file_name string, landed_at timestamp, sender string, telco string, tables array<string>, statement_month date,
        delivered_at timestamp, status string, problem string, lines bigint
    """,
    QUARANTINE: f"{LINE_SCHEMA}, landed_at timestamp, raw_cells map<string, string>, corrected int",
    CORRECTIONS: f"{CORRECTION_SCHEMA}, raw_cell string, outcome string, load_no int",
}
