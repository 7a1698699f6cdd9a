"""Sheet layouts and header mappings for each sender's statement workbooks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from leadtally.sources.workbooks import Sheet


@dataclass(frozen=True)
class SheetLayout:
    """Mapping from one sheet to its target table.

    ``headers`` maps each column of ``table`` to its normalized header. If ``names`` is empty, the first tab is used.
    ``kind`` is stored in the table's ``sheet`` column, if it has one.
    """

    table: str
    headers: Mapping[str, str]
    names: Sequence[str] = ()
    kind: str | None = None

    @property
    def sheet(self) -> Sheet:
        """The headers and sheet names to look for in a workbook."""
        return Sheet(tuple(self.headers.values()), self.names)


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


# Column names mapped to the lenders' normalized headers.
_COMMISSION_HEADERS = {
    "lead_id": "lead_id",
    "sent_date": "ngay_gui_data",
    "contract_no": "so_hop_dong",
    "product_name": "ma_san_pham",
    "loan_amount": "doanhso",
    "commission": "hoahong",
    "disbursed_date": "ngay_gn",
    "address": "dia_chi",
}
_FEEDBACK_HEADERS = {
    "lead_id": "mobile2",
    "qualify_flag": "q",
    "duplicate_data": "duplicatedata",
    "reason": "reason",
    "submit_data": "submitdata",
}
_CHANNEL_LOAN_HEADERS = {
    "lead_id": "lead_id",
    "phone_number": "phone",
    **_identity_mapping(
        "no_of_days", "loanamount", "disburse_date", "fee_non_vat", "fee_vat"
    ),
}
_TIERED_HEADERS = _identity_mapping(
    "app_id_c",
    "product_detail",
    "phone_number",
    "customer_name",
    "national_id",
    "score_band",
    "dist_date",
    "introducer_fee",
)

# Required sheets per sender. A sender is a lender, suffixed with the carrier if it reports per carrier.
LAYOUTS = {
    "alder": [SheetLayout("commission_claims", _COMMISSION_HEADERS)],
    "birch-ruby": [SheetLayout("lead_feedback", _FEEDBACK_HEADERS, ["Sheet1"])],
    "birch-jade": [
        SheetLayout("lead_feedback", _FEEDBACK_HEADERS, ["Leads_jade"]),
        SheetLayout("channel_claims", _CHANNEL_LOAN_HEADERS, ["Loans_jade"]),
    ],
    "birch-onyx": [
        SheetLayout("lead_feedback", _FEEDBACK_HEADERS, ["Leads_noscore", "Leads_ns"]),
        SheetLayout("channel_claims", _CHANNEL_LOAN_HEADERS, ["Loans no score"]),
    ],
    "cedar": [
        SheetLayout(
            "tiered_claims",
            _TIERED_HEADERS | _identity_mapping("disb_amt"),
            ["Inhouse_Loan"],
            kind="loan",
        ),
        SheetLayout(
            "tiered_claims",
            _TIERED_HEADERS | _identity_mapping("card_limit"),
            ["Inhouse_Card"],
            kind="card",
        ),
    ],
}
