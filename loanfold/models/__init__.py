"""Loan modeling jobs: credit and prepayment models, model fitting, segmentation and forecasting."""
