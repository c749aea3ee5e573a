"""Sources and sinks: landed registry tables, landed listing pages, artifact
file trees, and the registry fetcher that lands them."""
