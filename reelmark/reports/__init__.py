"""Reports on sources, loads and the warehouse. All are lazily evaluated and read-only."""
