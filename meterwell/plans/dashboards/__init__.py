"""Built-in and user-defined reports over the event tables."""
