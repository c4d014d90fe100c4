"""Job monitoring reports on scheduler definitions and run history."""
