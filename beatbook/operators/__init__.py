"""DataFrame operators shared across jobs. All of them tolerate heavily skewed keys."""
