"""Command-line interface. Run `python -m balcao --help` to list the commands."""
