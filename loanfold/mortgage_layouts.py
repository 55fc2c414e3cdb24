"""Built-in layouts of the static and monthly mortgage files.

The lists of valid metro and postal codes are long and change between the publisher's releases, so
they are treated as reference data. Pass them in, or store all specs as tables and load them with
:func:`loanfold.sources.specs.read_layouts`.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from loanfold.layout import DEFAULT_AS_OF, DerivedField, FieldSpec, Layout, Layouts

MISSING_DATE = "1970-01-01"
MAX_AMOUNT = 2_000_000

# Postal abbreviations of the US states, the District of Columbia and three territories.
STATES = (
    "AK AL AR AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY"
)
DELINQUENCY_CODES = " ".join([*map(str, range(1000)), "RA"])

# Regex patterns for metro and postal codes.
GEO_CODE_PATTERNS = {"msa_d": "[0-9]{5}", "zip": "(?!000)[0-9]{3}00"}


def _int(name, lo, hi, description, default=None):
    return FieldSpec(name, "int", "-1", description, lo=lo, hi=hi, default=default)


def _float(name, lo, hi, description, default=None):
    return FieldSpec(name, "float", "-1", description, lo=lo, hi=hi, default=default)


def _event_amount(name, description):
    return _float(name, -MAX_AMOUNT, MAX_AMOUNT, description, default="0")


def _month(name, lo, description, ahead=0, default=None):
    return FieldSpec(
        name,
        "date",
        MISSING_DATE,
        description,
        lo=lo,
        months_ahead=ahead,
        default=default,
    )


def _code(name, codes, description, missing="X", default=None):
    return FieldSpec(
        name, "code", missing, description, codes=tuple(codes.split()), default=default
    )


def _text(name, missing, description):
    return FieldSpec(name, "text", missing, description)


# Field specs for both files in column order, with valid ranges, allowed codes and sentinel values.
STATIC_FIELDS = (
    _int("fico", 301, 850, "Borrower's credit score at origination"),
    _month("fp_dt", 199901, "Month of the first payment"),
    _code("first_time", "Y N", "Y for a first-time buyer"),
    _month("mat_dt", 199901, "Month of the last scheduled payment", ahead=480),
    _code("msa_d", "", "Metro area or division, 00000 for none", "XXXXX", "00000"),
    _int("mi", 0, 55, "Percent of the loan covered by mortgage insurance"),
    _int("units", 1, 4, "Number of dwellings"),
    _code("occ", "P S I", "P main home, S second home, I investment"),
    _int("cltv", 1, 998, "All liens as a percent of the home's value"),
    _int("dti", 1, 65, "Debt service as a percent of income"),
    _float("opb", 1000, MAX_AMOUNT, "Original balance"),
    _int("ltv", 1, 998, "Original balance as a percent of the home's value"),
    _float("rate", 0, 15, "Original interest rate in percent a year"),
    _code("channel", "B R T C", "B broker, R retail, T third party, C correspondent"),
    _code("p_pen", "Y N", "Y if prepaying carries a penalty"),
    _code("am_type", "FRM ARM", "FRM fixed rate, ARM adjustable rate", "XXX"),
    _code("state", STATES, "State of the home", "XX"),
    _code(
        "prop_type",
        "SF CO CP MH PU",
        "House, condo, co-op, manufactured or planned unit",
        "XX",
    ),
    _code("zip", "", "First three digits of the postal code, then 00", "00000"),
    _text("ln_id", "error", "Loan id"),
    _code(
        "purpose",
        "P C N R",
        "P purchase; refinancing with cash out C, without N, unstated R",
    ),
    _int("term", 1, 700, "Number of scheduled payments"),
    _int("num_borr", 1, 10, "Number of borrowers"),
    _text("seller", "unknown", "Lender that delivered the loan"),
    _text("servicer", "unknown", "Firm that services the loan now"),
    _code("s_conform", "Y N", "Y above the conforming size", default="N"),
    _text("pre_harp_ln_id", "error", "Id of the loan that this one refinanced"),
    _code("program", "H F R 9", "Affordable lending program, 9 for none", default="9"),
    _code("harp", "Y N", "Y for a relief refinancing", default="N"),
    _code(
        "val_mthd",
        "1 2 3 9",
        "Valuation: 1 automated, 2 full appraisal, 3 other, 9 unknown",
    ),
    _code("io", "Y N", "Y if the loan starts interest-only", default="N"),
)

MONTHLY_FIELDS = (
    _text("ln_id", "error", "Loan id"),
    _month("month", 199001, "Reporting month"),
    _float("upb", 0, MAX_AMOUNT, "Unpaid balance"),
    _code("dq_stat", DELINQUENCY_CODES, "Payments behind, or RA when repossessed", "!"),
    _int("age", 0, 600, "Age in months as the servicer reports it"),
    _int("r_term_lgl", 0, 600, "Months to legal maturity"),
    _month(
        "defect_dt",
        199001,
        "Month an underwriting defect was settled",
        default=MISSING_DATE,
    ),
    _code("mod", "Y P N", "Modified: Y this month, P earlier, N never", default="N"),
    _code(
        "zb",
        "01 02 03 96 09 15 00",
        "Why the loan ended, 00 while it is open",
        default="00",
    ),
    _month("zb_dt", 199001, "Month the loan ended", default=MISSING_DATE),
    _float("cur_rate", 0, 15, "Current interest rate in percent a year"),
    _float("defrl", 0, 1_000_000, "Deferred balance"),
    _month("lp_dt", 199001, "Month of the last payment made", default=MISSING_DATE),
    _event_amount("fcl_pro_mi", "Foreclosure proceeds from insurance"),
    _event_amount("fcl_pro_net", "Foreclosure proceeds from the sale"),
    _event_amount("fcl_pro_mw", "Other foreclosure proceeds"),
    _event_amount("fcl_exp", "Total foreclosure costs, negative"),
    _event_amount("fcl_l_exp", "Legal costs, negative"),
    _event_amount("fcl_p_exp", "Maintenance costs, negative"),
    _event_amount("fcl_taxes", "Taxes and insurance, negative"),
    _event_amount("fcl_m_exp", "Remaining costs, negative"),
    _event_amount("fcl_loss", "Result of the foreclosure, negative for a loss"),
    _event_amount("mod_t_loss", "Cost of modifications to date"),
    _code("step_mod", "Y N", "Y if the modified rate steps up", default="N"),
    _code(
        "pay_pl",
        "Y P N",
        "Payments deferred: Y this month, P earlier, N never",
        default="N",
    ),
    _int(
        "e_ltv", 1, 900, "Balance as a percent of today's estimated value", default="0"
    ),
    _float("zb_upb", 0, MAX_AMOUNT, "Balance just before the loan ended", default="0"),
    _float("accr_int", 0, 500_000, "Interest in arrears", default="0"),
    _code("dq_dis", "Y N", "Y if behind because of a disaster", default="N"),
    _code(
        "bap",
        "F R T N",
        "F forbearance, R repayment plan, T trial, N no help",
        default="N",
    ),
    _float(
        "mod_c_loss",
        -150_000,
        150_000,
        "This month's cost of modifications",
        default="0",
    ),
    _float("int_upb", 0, MAX_AMOUNT, "Interest-bearing balance", default="0"),
)

_HOME_VALUE = "try_divide(double(opb), ltv / 100d)"

STATIC_DERIVED = (
    DerivedField(
        "file_static", "text", ("src_path",), "src_path", "File of the static row"
    ),
    DerivedField(
        "vintage",
        "text",
        ("fp_dt",),
        "coalesce(concat(year(fp_dt), 'Q', quarter(fp_dt)), '1970Q1')",
        "Year and quarter of the first payment",
    ),
    DerivedField(
        "prop_val",
        "float",
        ("opb", "ltv"),
        f"if({_HOME_VALUE} >= 1000 AND {_HOME_VALUE} <= 5000000, float({_HOME_VALUE}), NULL)",
        "Value of the home at origination, from balance and loan-to-value",
        missing="-1",
    ),
)

MONTHLY_DERIVED = (
    DerivedField(
        "file_monthly", "text", ("src_path",), "src_path", "File of the monthly rows"
    ),
    DerivedField(
        "dq",
        "int",
        ("dq_stat",),
        "if(dq_stat = 'RA', NULL, try_cast(dq_stat AS int))",
        "Number of payments behind",
        missing="-1",
    ),
    DerivedField(
        "reo",
        "code",
        ("dq_stat",),
        "if(dq_stat = 'RA', 'Y', 'N')",
        "Y if the home is repossessed",
        codes=("Y", "N"),
    ),
)


def mortgage_layouts(
    metro_areas: Collection[str],
    postal_areas: Collection[str],
    as_of: date = DEFAULT_AS_OF,
) -> Layouts:
    """Build both layouts with the allowed ``msa_d`` and ``zip`` codes and a validation date."""
    allowed_codes = {
        "msa_d": tuple(sorted(metro_areas)),
        "zip": tuple(sorted(postal_areas)),
    }
    static_fields = (
        replace(field, codes=allowed_codes.get(field.name, field.codes))
        for field in STATIC_FIELDS
    )
    return with_derived_fields(tuple(static_fields), MONTHLY_FIELDS, as_of)


def lenient_layouts(as_of: date = DEFAULT_AS_OF) -> Layouts:
    """Build both layouts without area lists, validating metro and postal codes by format only."""
    static_fields = (
        replace(field, code_pattern=GEO_CODE_PATTERNS.get(field.name))
        for field in STATIC_FIELDS
    )
    return with_derived_fields(tuple(static_fields), MONTHLY_FIELDS, as_of)


def with_derived_fields(
    static_fields: tuple[FieldSpec, ...],
    monthly_fields: tuple[FieldSpec, ...],
    as_of: date,
) -> Layouts:
    return Layouts(
        Layout("static", static_fields, STATIC_DERIVED, as_of),
        Layout("monthly", monthly_fields, MONTHLY_DERIVED, as_of),
    )
