from tallylake.cli import main

raise SystemExit(main())
