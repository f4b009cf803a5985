"""The month-by-cell feature panel and the training sets derived from it."""
