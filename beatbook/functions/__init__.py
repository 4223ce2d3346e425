"""Column expressions for the text, dates, codes and coordinates of incident records."""
