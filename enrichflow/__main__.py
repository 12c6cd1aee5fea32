from enrichflow.cli import main

raise SystemExit(main())
