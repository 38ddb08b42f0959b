"""Models trained on the ledger: categorisation, forecasting, segmentation and income rules."""
