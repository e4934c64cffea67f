"""Jobs for the new page and pending changes review queues."""
