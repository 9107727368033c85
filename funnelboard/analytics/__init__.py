"""Analytics that supplement the daily report: attainment over time, conversion, field work and customers."""
