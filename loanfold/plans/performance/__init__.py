"""Monthly loan performance reports: delinquency, prepayment, workouts and yield."""
