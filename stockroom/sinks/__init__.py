"""Writers for files, versioned tables and document stores."""
