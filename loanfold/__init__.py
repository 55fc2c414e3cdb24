"""Build and analyse validated, nested loan tables from quarterly mortgage files with Spark."""

from loanfold.layout import DerivedField, FieldSpec, Layout, Layouts, SpecError
from loanfold.mortgage_layouts import lenient_layouts, mortgage_layouts
from loanfold.operators.dictionary import describe
from loanfold.operators.loan_table import LoanBook, StoredLoans
from loanfold.operators.lookup import LoanFinder
from loanfold.operators.records import Records
from loanfold.session import build_session
from loanfold.sources.data_folder import DataFolder
from loanfold.sources.downloads import Download, IncompleteDownload
from loanfold.sources.table import Table

__all__ = [
    "DataFolder",
    "DerivedField",
    "Download",
    "FieldSpec",
    "IncompleteDownload",
    "Layout",
    "Layouts",
    "LoanBook",
    "LoanFinder",
    "Records",
    "SpecError",
    "StoredLoans",
    "Table",
    "build_session",
    "describe",
    "lenient_layouts",
    "mortgage_layouts",
]
