"""Column expressions shared by the reports: totals, codes and calendar attributes."""
