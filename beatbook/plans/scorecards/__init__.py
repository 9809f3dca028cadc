"""The area scorecard and its breakdowns by year, district and offence."""
