"""Daily, weekly and monthly claim volume, and warehouse extracts for reporting."""
