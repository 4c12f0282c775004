"""Statistical models fitted to sheets and facts."""
