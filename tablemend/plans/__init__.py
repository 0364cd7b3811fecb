"""The ERP migration and its checks, composed from the generic operators."""
